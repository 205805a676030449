SELECT execution_id,
       problem IS NULL AS is_valid,
       problem,
       if(is_valid, list_product(list_transform(json_extract(parameters, '$.*'), lambda o: json_array_length(o))), NULL)::BIGINT
           AS plan_size,
       if(is_valid, coalesce(json_type(spec, '$.test_specification.depletion_configuration'), 'NULL') != 'NULL', NULL)
           AS depletion_required
FROM sweep_specs
