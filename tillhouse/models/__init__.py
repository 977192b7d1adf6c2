"""Entity resolution, segmentation, prediction and anomaly detection models built on the warehouse."""
