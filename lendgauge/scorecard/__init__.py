"""Credit scorecard modelling: metric evaluation, binning, grade calibration, scoring, validation and explanation."""
