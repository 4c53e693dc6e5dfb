"""The analyses, each as a function of DataFrames and a job over a data folder."""
