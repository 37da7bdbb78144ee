-- Each page's host and path, and the longest rule that fits them.
WITH
    rules(verdict, site, prefix) AS (
        VALUES
            ('block', 'net', '/'),
            ('allow', 'example.net', '/en/'),
            ('block', 'example.com', '/de/'),
            ('allow', 'org', '/fr/')
    ),
    addresses AS (
        SELECT
            page_id,
            translate(
                regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                'abcdefghijklmnopqrstuvwxyz'
            ) AS host,
            regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages
    )
SELECT page_id, host, path, site || prefix AS rule, coalesce(verdict, 'allow') AS verdict
FROM addresses LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(site || prefix) DESC) = 1
