"""Jobs that write to the warehouse. Each can be safely interrupted and restarted at any point."""
