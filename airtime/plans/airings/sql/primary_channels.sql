SELECT * REPLACE (coalesce(nullif(neustar_id, 999), 808080) AS neustar_id,
                  coalesce(dma_rank, 0) AS dma_rank)
FROM channels
QUALIFY row_number() OVER (PARTITION BY broadcaster_id ORDER BY channel_id) = 1
