SELECT row_id, unnest([
        if(_pipeline_run_id IS NULL, ['_pipeline_run_id'], []),
        if(_ingested_at IS NULL, ['_ingested_at'], []),
        if(price_tier IS NULL, ['price_tier'], []),
        if(property_type IS NULL, ['property_type'], []),
        if(locality IS NULL, ['locality'], []),
        if(has_valid_price IS NULL, ['has_valid_price'], []),
        if(has_valid_locality IS NULL, ['has_valid_locality'], []),
        if(state IS NULL, ['state'], [])
    ], recursive := true) AS column_name,
    _pipeline_run_id, _source_file, locality, source_url
FROM ${silver_history}
