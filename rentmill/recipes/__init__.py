"""Small reports that each apply one operator to the listing tables.

Use them to preview a cleaning step, measure or check on real data before adding it to a job. They
also serve as usage examples for the operator library.
"""
