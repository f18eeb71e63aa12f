SELECT row_id, locality, state, rent AS weekly_rent FROM ${priced_history}
