-- uses: yearly_scores
WITH stages(process_name, records) AS (
    SELECT 'load_liquid_universe', count(*) FROM liquid_universe
    UNION ALL SELECT 'load_pairs_universe', count(*) FROM pairs_universe
    UNION ALL SELECT 'load_spreads', count(*) FROM spreads
    UNION ALL SELECT 'load_lsr_feature', count(*) FROM lsr_feature
    UNION ALL SELECT 'load_ed_feature', count(*) FROM ed_feature
    UNION ALL SELECT 'load_yearly_scores', count(*) FROM yearly_scores
)
SELECT process_name, 'load_features' AS parent_name, 2021::BIGINT AS year_processed, records AS records_processed
FROM stages
UNION ALL
SELECT 'load_features', NULL, 2021, sum(records)::BIGINT FROM stages
