"""Data-parallel training of generative adversarial networks (GANs) on Spark.

MLlib has no generative models. Here Spark shards the rows, each task runs mini-batch updates on its own shard,
and the results are averaged after each epoch.
"""
