"""Call campaigns: issuing lead lists, archiving them, and backtesting them against actual purchases."""
