"""Plan, monitor and analyse load tests of message-broker clusters on Spark."""

__version__ = "0.1.0"
