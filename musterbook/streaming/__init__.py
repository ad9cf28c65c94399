"""Structured Streaming jobs. They use no watermarks, because late-arriving reports must never be dropped."""
