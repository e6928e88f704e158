"""Column expressions. None depends on the session's time zone or runs Python on executors."""
