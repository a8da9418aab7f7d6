-- Every rule tried on every page.
WITH site_rules(site, beginning, verdict) AS (
    VALUES
        ('org', '/', 'allow'),
        ('example.org', '/es/', 'block'),
        ('example.org', '/en/1', 'block'),
        ('com', '/fr/', 'allow'),
        ('com', '/de/', 'block')
),
addresses AS (
    SELECT
        page_id,
        regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)([^#]*)', ['host', 'path', 'query'])
            AS part,
        translate(part['host'], 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        part['path'] AS path,
        regexp_matches(
            host || path || part['query'],
            '(?s)/wp-admin/|/wp-login\.php|/cgi-bin/|/checkout([^\w.%-]|$)'
                || '|[^\w.%-](sessionid|replytocom)=|/ads/.*/banner|\.(exe|zip)$'
        ) AS holds_no_prose
    FROM pages
)
SELECT
    page_id,
    host,
    path,
    site || beginning AS rule,
    coalesce(verdict, if(holds_no_prose, 'block', 'allow')) AS verdict
FROM addresses
LEFT JOIN site_rules ON ends_with('.' || host, '.' || site) AND starts_with(path, beginning)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
