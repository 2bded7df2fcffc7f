"""Intent labels from sales calls, and a neural network that predicts intent for suppliers not yet called."""
