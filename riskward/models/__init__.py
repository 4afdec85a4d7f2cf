"""Model inputs, deployed tree models and their explanations, and training with Spark ML."""
