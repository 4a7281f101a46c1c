"""MLlib models and the data splits used to train and evaluate them."""
