"""Column expressions. All use only built-in Spark functions and work under ANSI mode in any session time zone."""
