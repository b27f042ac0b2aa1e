"""Durable programs: resumable handlers, dataset stages and maps that checkpoint their progress to a journal."""
