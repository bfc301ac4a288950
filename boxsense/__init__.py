"""boxsense: analytics for smart litter-box activity logs on Spark.

Merges refetched device histories, parses them into typed events, attributes
weight readings to cats, rebuilds visit sessions, runs the health rules and
renders one digest per household, all as lazy DataFrame plans.
"""

__version__ = "0.1.0"
