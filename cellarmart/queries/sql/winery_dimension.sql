SELECT DISTINCT wineryid AS WineryID, wineryname AS WineryName FROM wineries WHERE wineryname <> ''
