SELECT model_version, maps.key AS feature, shares.key AS category, shares.value::DOUBLE AS share
FROM model_releases, json_each(freq_maps) AS maps, json_each(maps.value) AS shares
