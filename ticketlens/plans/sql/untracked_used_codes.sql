SELECT * FROM untracked
