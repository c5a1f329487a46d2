-- uses: invoice_details
WITH numbered AS (
    SELECT invoice_id,
           (row_number() OVER (
               PARTITION BY invoice_id ORDER BY sfdc_advertiser_name, isci, line_id
           ))::INT AS row_no,
           line_id, sfdc_advertiser_name, isci, coalesce(count_detections, 0) AS isci_detections
    FROM priced_lines
    WHERE invoice_kind = 'monthly' AND line_id IN (SELECT line_id FROM invoice_details)
)
SELECT *,
       if(row_no = min(row_no) OVER advertiser, count(DISTINCT isci) OVER advertiser, NULL)
           AS advertiser_iscis,
       if(row_no = 1, count(DISTINCT isci) OVER invoice, NULL) AS invoice_iscis,
       if(row_no = 1, sum(isci_detections) OVER invoice, NULL)::BIGINT AS invoice_detections
FROM numbered
WINDOW advertiser AS (PARTITION BY invoice_id, sfdc_advertiser_name),
       invoice AS (PARTITION BY invoice_id)
