"""Plans that compose operators into the analysis's tables and reports."""
