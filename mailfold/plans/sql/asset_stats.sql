-- Files, bytes and MiB of screenshots under the default prefix.
SELECT count(*) AS files, CAST(coalesce(sum(size), 0) AS BIGINT) AS bytes,
       round(coalesce(sum(size), 0) / 1048576.0, 2) AS mib
FROM assets WHERE starts_with(name, 'screenshots/')
