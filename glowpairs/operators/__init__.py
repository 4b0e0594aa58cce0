"""DataFrame -> DataFrame operators of the dataset build."""
