SELECT set_num, id AS inventory_id, version AS inventory_version, version_count FROM (
  SELECT *, row_number() OVER (PARTITION BY set_num ORDER BY version DESC NULLS LAST, id ASC) AS rn,
         count(*) OVER (PARTITION BY set_num) AS version_count
  FROM inventories
) WHERE rn = 1
