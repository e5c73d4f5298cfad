-- One row per sample and feature; a missing value is null.
SELECT sample_id, Class, feature, CASE WHEN isfinite(measured) THEN measured END AS value
FROM bean_samples
UNPIVOT INCLUDE NULLS (measured FOR feature IN (
    Area, Perimeter, MajorAxisLength, MinorAxisLength, AspectRation, Eccentricity, ConvexArea,
    Solidity, roundness, Compactness
))
