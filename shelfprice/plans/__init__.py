"""Jobs: functions of (spark, root) that read the stored tables under ``root``
and return one result DataFrame. Jobs that persist data write under the
session's shared checkpoint folder."""
