SELECT
    policy_id,
    len([
        x FOR x IN [ind_01, ind_02_cat, ind_03, ind_04_cat, ind_05_bin, reg_01, car_01_cat, car_02_cat, car_03, calc_01, calc_02]
        IF x = -1
    ])::INTEGER AS n_missing,
    printf('%d_%d_%d_%d_%d_', ind_01, ind_02_cat, ind_03, ind_04_cat, ind_05_bin) AS ind_key,
    count(*) OVER (PARTITION BY ind_01, ind_02_cat, ind_03, ind_04_cat, ind_05_bin) AS ind_key_count,
    count(*) OVER (PARTITION BY ind_02_cat) AS ind_02_cat_count,
    count(*) OVER (PARTITION BY ind_04_cat) AS ind_04_cat_count,
    count(*) OVER (PARTITION BY car_01_cat) AS car_01_cat_count,
    count(*) OVER (PARTITION BY car_02_cat) AS car_02_cat_count,
    list_position((SELECT list_sort(list(DISTINCT ind_02_cat)) FROM policies WHERE claimed IS NOT NULL), ind_02_cat) - 1
        AS ind_02_cat_code,
    list_position((SELECT list_sort(list(DISTINCT ind_04_cat)) FROM policies WHERE claimed IS NOT NULL), ind_04_cat) - 1
        AS ind_04_cat_code,
    list_position((SELECT list_sort(list(DISTINCT car_01_cat)) FROM policies WHERE claimed IS NOT NULL), car_01_cat) - 1
        AS car_01_cat_code,
    list_position((SELECT list_sort(list(DISTINCT car_02_cat)) FROM policies WHERE claimed IS NOT NULL), car_02_cat) - 1
        AS car_02_cat_code
FROM policies
