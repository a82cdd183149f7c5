"""Ready-made jobs over a dataset folder.

Every job takes a Spark session and the folder holding the tables
(``click_messages``, ``click_log``, ``ban_entries``, ``access_log``,
``log_export``, ...) and returns a DataFrame.  Jobs that write tables put
them in a fresh folder under the session's ``spark.checkpoint.dir`` and
return what they wrote, read back.
"""
