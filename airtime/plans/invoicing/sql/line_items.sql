-- uses: billable_rows
-- The priced row behind each line, with the line's number and description.
WITH encoder AS (
    SELECT * FROM billable_rows WHERE invoice_kind = 'encoder'
    QUALIFY row_number() OVER (
        PARTITION BY invoice_id, per_device, if(per_device, encoder_id::VARCHAR, li_label)
        ORDER BY encoder_device_location, encoder_device_name, encoding_id, line_id) = 1
), weekly AS (
    SELECT * FROM billable_rows WHERE invoice_kind = 'weekly'
    QUALIFY row_number() OVER (
        PARTITION BY invoice_id, bcw_index, li_label ORDER BY affiliate, callsign, line_id) = 1
), monthly AS (
    SELECT * FROM billable_rows WHERE invoice_kind = 'monthly'
    QUALIFY row_number() OVER (
        PARTITION BY invoice_id, li_label, li_total, li_quantity
        ORDER BY sfdc_advertiser_name, isci, line_id) = 1
), weeks AS (
    SELECT * FROM broadcast_weeks
    QUALIFY row_number() OVER (PARTITION BY bcw_index ORDER BY bcw_id) = 1
)
SELECT *,
       row_number() OVER (
           PARTITION BY invoice_id
           ORDER BY encoder_device_location, encoder_device_name, encoding_id, line_id) AS line_no,
       concat(encoder_type, ' : ', encoder_device_name, ' : ', encoder_device_location, ' - ',
              li_label) AS line_desc
FROM encoder
UNION ALL
SELECT weekly.*, row_number() OVER (PARTITION BY invoice_id ORDER BY bcw_index, li_label),
       concat(bcw_index, ' : ', bcw_start_date, ' - ', bcw_end_date, ' : ', li_label)
FROM weekly LEFT JOIN weeks USING (bcw_index)
UNION ALL
SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY sfdc_advertiser_name, isci, line_id),
       li_label
FROM monthly
