"""DataFrame-to-DataFrame operators: rules, segmentation, extraction, counts and rankings."""
