WITH sound AS (
    SELECT *, if(contract_version = 1, first_layout, second_layout) AS layout FROM clearing_files WHERE fault IS NULL
), found(delivery_id, contract_version, column_name, kind) AS (
    SELECT delivery_id, contract_version, f, 'additive' FROM sound, unnest(field_names) u(f)
           WHERE NOT list_contains(layout, f)
    UNION SELECT delivery_id, contract_version, f, 'column_removed' FROM sound, unnest(layout) u(f)
          WHERE NOT list_contains(field_names, f)
    UNION SELECT delivery_id, contract_version, '*', 'reordered' FROM sound
          WHERE [f FOR f IN field_names IF list_contains(layout, f)] <> [f FOR f IN layout IF list_contains(field_names,
              f)]
)
SELECT *, kind <> 'additive' AS is_breaking FROM found
