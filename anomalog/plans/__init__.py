"""Jobs: each function takes a session and the folder holding the tables and
returns the DataFrame the job produces (nothing is collected)."""
