"""Feature matrices, boosted-tree classifiers, calibration and evaluation."""
