SELECT set_num AS set_number FROM catalog_sets WHERE year BETWEEN 1949 AND 2024
