SELECT delivery_id, fault, sound.* EXCLUDE (delivery_id)
FROM clearing_files LEFT JOIN (
    SELECT delivery_id, settlement_date, file_sequence, revision, contract_version,
           [f FOR f IN field_names IF list_contains(layout, f)] <> layout AS is_breaking,
           len([f FOR f IN field_names IF NOT list_contains(layout, f)])::INT AS added_fields
    FROM (SELECT *, if(contract_version = 1, first_layout, second_layout) AS layout FROM clearing_files
        WHERE fault IS NULL)
) sound USING (delivery_id)
