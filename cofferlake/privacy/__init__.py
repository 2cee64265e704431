"""Personal data handling: tokenisation, the token vault, erasure, and the privacy policy for gold."""
