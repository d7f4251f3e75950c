"""paddock: a motorsport lakehouse on Spark.

Raw race tables land in Bronze, are cleaned into Silver and shaped into a Gold
star schema; analytics, model features, classifiers, graph analytics and a
live lap stream are built on top, all as Spark DataFrame / SQL jobs.
"""

__version__ = "0.1.0"
