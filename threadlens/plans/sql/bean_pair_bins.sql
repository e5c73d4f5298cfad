-- Counts per class, pair of features and pair of bins.
-- uses: bean_bins
SELECT x.Class, x.feature AS feature_x, y.feature AS feature_y,
       x.bin_no AS bin_x, y.bin_no AS bin_y, count(*) AS sample_count
FROM bean_bins x
JOIN bean_bins y ON x.sample_id = y.sample_id AND x.plot_no < y.plot_no
GROUP BY ALL
