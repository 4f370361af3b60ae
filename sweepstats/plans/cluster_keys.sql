-- Stack name of each inventory cluster.
SELECT prefix,
       CASE WHEN brokers_per_zone IS NULL THEN prefix
            ELSE prefix || CAST(brokers_per_zone * greatest(coalesce(num_subnets, 3), 3) AS VARCHAR)
                 || '-' || regexp_replace(instance_type, '[^A-Za-z0-9]', '', 'g')
                 || '-' || CAST(volume_size AS VARCHAR)
                 || '-' || CASE WHEN encrypted THEN 't' ELSE 'f' END
                 || '-' || regexp_replace(kafka_version, '[^A-Za-z0-9]', '', 'g')
       END AS stack_name
FROM clusters
