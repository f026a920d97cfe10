"""DataFrame -> DataFrame operators over the current ledger and its dimensions."""
