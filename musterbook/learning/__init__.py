"""Models trained on warehouse data: imputation, column classification, segmentation and record linkage."""
