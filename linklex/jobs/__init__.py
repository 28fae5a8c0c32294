"""The core jobs, exposed as DataFrame functions, file-based jobs and a launcher keyed by letter."""
