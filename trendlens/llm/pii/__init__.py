"""PII detection for email addresses, IP addresses, card numbers and phone numbers."""
