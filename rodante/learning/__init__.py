"""Models trained on the registrations: imputation, market segmentation, a price index and a forecast."""
