"""Models trained on historical sign-ups, requests and manually selected candidates."""
