"""lurelens: unsupervised manipulation-risk scoring of social-media posts on Spark.

Every post is scored on its wording (content risk), its author's behaviour (author
risk) and how many accounts push the same narrative in a short time (coordination
risk). Scores come with reason codes, feed a self-trained hashed n-gram text model,
and roll up into reports by language, platform, author and hour. All work is
expressed with Spark DataFrames and Structured Streaming.
"""

__version__ = "0.1.0"
