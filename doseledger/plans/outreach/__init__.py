"""Patient outreach lists for practices: invitations, follow-ups and safety checks."""
