"""DataFrame -> DataFrame operators of the segmentation: rollup, cuts, tiers, events, scores."""
