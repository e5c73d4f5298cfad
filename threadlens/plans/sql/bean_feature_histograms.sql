-- Counts per class, feature and bin.
-- uses: bean_bins
SELECT Class, feature, bin_no,
       low + (bin_no - 1) * span / 20 AS bin_low, low + bin_no * span / 20 AS bin_high,
       count(*) AS sample_count
FROM bean_bins
GROUP BY ALL
