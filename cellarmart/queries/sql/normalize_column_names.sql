SELECT wineryid AS WineryID, wineryname AS WineryName, website AS Website FROM wineries
