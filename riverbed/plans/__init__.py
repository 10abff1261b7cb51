"""The jobs, each as a builder over DataFrames and a query over the stored tables."""
