-- uses: latest_set_inventories, current_lines
SELECT set_num, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(coalesce(sum(quantity) FILTER (WHERE spare), 0) AS BIGINT) AS spare_quantity,
       CASE WHEN sum(quantity) <> 0 THEN coalesce(sum(quantity) FILTER (WHERE spare), 0) / sum(quantity) END AS spare_share
FROM current_lines GROUP BY set_num
