SELECT profile_id,
       CASE profile_deleted WHEN true THEN 'True' WHEN false THEN 'False' END AS deleted_text,
       list_transform(profile_attributes, lambda a: {
           field_name: coalesce(a.field_name, ''),
           is_required: CASE a.is_required WHEN true THEN 'True' WHEN false THEN 'False'
                                           ELSE '' END,
           max_length: coalesce(a.max_length::VARCHAR, '')}) AS attributes_as_strings,
       coalesce(array_to_string(list_transform(profile_attributes, lambda a: json_object(
           'field_name', a.field_name, 'is_required', a.is_required,
           'max_length', a.max_length)::VARCHAR), ', '), '') AS attributes_json
FROM formats WHERE profile_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY profile_id ORDER BY format_id) = 1
