"""Jobs that train models on the stored documents, mainly to impute missing values."""
