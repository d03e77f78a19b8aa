"""Batch jobs. Each writes its data before its ledger, so a failed run can be completed by rerunning."""
