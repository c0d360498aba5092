"""Applicant borrowing and repayment behaviour, with a focus on sequence and recency."""
