-- uses: ranked_reports
-- Every session report with its click identifier.
WITH split AS (
    SELECT *, string_split(regexp_extract(url, '(?s)\?(.*)', 1), '&') AS pieces FROM ranked_reports
), typed AS (
    SELECT *, CASE WHEN url <> '' THEN list_filter(
        ['gclid', 'gad_source', 'gbraid', 'wbraid', 'dclid', 'fbclid', 'fbc', 'fbp', 'msclkid',
         'msadid', 'mstokid', 'ttduid', 'bwid', 'twclid', 'li_fat_id', 'snapcid', 'ttclid',
         'pinterest_sclcid', 'uid', 'uid2', 'uid3'],
        lambda n: len(list_filter(pieces, lambda p: starts_with(p, n || '='))) > 0
                  OR (n = 'gclid' AND gclid <> ''))[1] END AS tracking_type
    FROM split
)
SELECT * EXCLUDE (pieces),
       coalesce(substr(list_filter(pieces, lambda p: starts_with(p, tracking_type || '='))[1],
                       length(tracking_type) + 2),
                if(tracking_type = 'gclid', gclid, NULL)) AS tracking_id
FROM typed
