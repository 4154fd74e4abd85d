"""Models trained on postings: turnover forecasting, segmentation, account type classification and anomaly scoring."""
