-- The bin of each labelled sample in each plotted feature.
-- uses: bean_values
SELECT sample_id, Class, feature,
       list_position(
           ['Area', 'Perimeter', 'AspectRation', 'Eccentricity', 'roundness', 'Compactness'], feature
       ) AS plot_no,
       min(value) OVER (PARTITION BY feature) AS low,
       max(value) OVER (PARTITION BY feature) - low AS span,
       CAST(if(span = 0, 1, least(floor(20 * (value - low) / span) + 1, 20)) AS INTEGER) AS bin_no
FROM bean_values
WHERE value IS NOT NULL AND plot_no IS NOT NULL
QUALIFY Class IS NOT NULL
