SELECT * REPLACE (weekly_rent::DOUBLE AS weekly_rent) FROM ${silver_history}
