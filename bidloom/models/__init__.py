"""Click models on Spark ML: training data, learners and model persistence."""
