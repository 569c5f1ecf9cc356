"""SQL expression builders shared by every layer. Nothing here triggers a shuffle or a Spark job.

They take and return Spark SQL strings, where each argument is a column name or another expression. A SQL
string is readable and reaches the JVM in one call, whereas a `Column` needs several calls per operator,
which adds seconds for the widest plans. `marketlens.functions.sql` converts the strings to columns.
"""
