-- Each saved version once, with its codes and length.
WITH versions AS (
    SELECT DISTINCT *,
           CASE WHEN length(attributes.description) > 10 THEN attributes.description END AS coded,
           left(attributes.description, 2) IN ('TV', 'RA') AS has_media,
           '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$' AS padding
    FROM encodings
), coded AS (
    SELECT *,
           coalesce(attributes.product_code, attributes.product_name,
                    attributes.donovan_agency_product_code,
                    regexp_replace(substr(coded, if(has_media, 7, 27), 4), padding, '', 'g')
           ) AS product_code,
           coalesce(attributes.isci, attributes.project_name,
                    regexp_replace(if(has_media, substr(coded, 19, 20), substr(coded, 9, 10)),
                                   padding, '', 'g')
           ) AS isci,
           coalesce(attributes.advertiser, attributes.client_code,
                    attributes.donovan_agency_advertiser_code,
                    regexp_replace(substr(coded, if(has_media, 3, 23), 4), padding, '', 'g')
           ) AS advertiser,
           CASE WHEN regexp_full_match(attributes.length, '[0-9]{1,6}(:[0-9]{1,6}){0,2}')
                THEN list_reverse(string_split(attributes.length, ':'))::BIGINT[]
           END AS parts
    FROM versions
)
SELECT * EXCLUDE (coded, has_media, padding, parts),
       replace(concat(regexp_replace(advertiser, padding, '', 'g'), '-',
                      regexp_replace(product_code, padding, '', 'g'), '-',
                      regexp_replace(attributes.campaign, padding, '', 'g')), ' ', '_'
       ) AS ad_prod_campaign,
       coalesce(parts[1], 0) + 60 * coalesce(parts[2], 0) + 3600 * coalesce(parts[3], 0)
           AS length_in_seconds
FROM coded
