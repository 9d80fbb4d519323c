-- uses: yearly_scores, pairs_universe
SELECT coalesce(p.issamesector, -1) AS issamesector, coalesce(p.issameindustry, -1) AS issameindustry,
       coalesce(p.isdelisted, -1) AS isdelisted, count(*) AS pairs, avg(lsr_sum) AS mean_lsr,
       median(lsr_sum) AS median_lsr, median(ed_sum) AS median_ed, avg(combo_score) AS mean_combo
FROM yearly_scores JOIN pairs_universe AS p USING (stock1, stock2)
GROUP BY CUBE (p.issamesector, p.issameindustry, p.isdelisted) HAVING count(*) > 0
